-- Cleaned points with their block.
SELECT *, point_index // (SELECT sample_size FROM settings) AS sample_index FROM clean_tracks
