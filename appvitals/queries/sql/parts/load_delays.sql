-- All delays of each log and date of arrival.
SELECT service, loaded_at::DATE, count(*), list((epoch_us(loaded_at) - epoch_us(time)) / 1e6)
FROM (${activity}) WHERE time IS NOT NULL GROUP BY 1, 2
