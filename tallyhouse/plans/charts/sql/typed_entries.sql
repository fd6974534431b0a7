WITH cells AS (
    SELECT if(COLUMNS(*) IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ), NULL, COLUMNS(*))
    FROM chart_entries
), matched AS (
    SELECT track_id, name, artists, country, album_name,
        regexp_extract(is_explicit, '(?i)^[\s\v\x85\pZ]*(true|false)[\s\v\x85\pZ]*$', 1) AS explicit,
        regexp_extract(
            COLUMNS('.*_date'),
            '^[\s\v\x85\pZ]*(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4})'
            || '([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?[\s\v\x85\pZ]*$',
            1
        ),
        try_cast(regexp_extract(
            COLUMNS(*), '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
        ) AS DOUBLE) AS '\0_number'
    FROM cells
), typed AS (
    SELECT track_id, name, artists, country, album_name, explicit,
        if(
            contains(COLUMNS('.*_date$'), '0000'),
            NULL,
            try_cast(regexp_replace(COLUMNS('.*_date$'), '^(\d\d?)/(\d\d?)/(\d{4})$', '\3-\1-\2') AS DATE)
        ),
        if(isfinite(COLUMNS('(.*)_number')), COLUMNS('(.*)_number'), NULL) AS '\1_real',
        if(COLUMNS('(.*)_number') % 1 = 0, try_cast(COLUMNS('(.*)_number') AS BIGINT), NULL) AS '\1_whole'
    FROM matched
)
SELECT track_id, name AS song_name, artists,
    try_cast(daily_rank_whole AS INT) AS daily_rank_top50list,
    try_cast(daily_movement_whole AS INT) AS daily_rank_movement,
    try_cast(weekly_movement_whole AS INT) AS weekly_rank_movement,
    country, snapshot_date AS snapshot_date_fromapi,
    try_cast(popularity_whole AS INT) AS song_popularity, try_cast(explicit AS BOOLEAN) AS is_explicit,
    duration_ms_whole AS duration_milliseconds, album_name, album_release_date,
    danceability_real AS danceability, energy_real AS energy_song_activity_level,
    try_cast(key_whole AS INT) AS song_key, loudness_real AS loudness_db,
    try_cast(mode_whole AS INT) AS mode_major_minor, speechiness_real AS speechiness,
    acousticness_real AS acousticness, instrumentalness_real AS instrumentalness,
    liveness_real AS liveness, valence_real AS valence_positiveness, tempo_real AS tempo_bpm,
    try_cast(time_signature_whole AS INT) AS time_signature
FROM typed
