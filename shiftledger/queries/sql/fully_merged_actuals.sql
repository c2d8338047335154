-- The daily actuals with no limit on the number of export files.
SELECT * EXCLUDE (run) FROM merged_actuals WHERE run = 'all'
