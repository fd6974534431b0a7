-- uses: artist_credits
SELECT DISTINCT artist FROM artist_credits
