"""Daily music charts: leaderboards, artist collaboration graphs and audio feature analysis."""
