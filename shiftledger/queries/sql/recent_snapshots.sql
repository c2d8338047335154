-- The 45 best export files.
SELECT * FROM ranked_exports WHERE priority <= 45
