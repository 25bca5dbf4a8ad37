-- Mean, median and Gini coefficient of stop frequency per dependency group.
-- uses: stop_frequency, stop_dependency
WITH stops AS (
    SELECT unnest([dependency, 'all']) AS dependency, frequency FROM stop_frequency JOIN stop_dependency USING (stop_id)
), spread AS (
    SELECT dependency, avg(abs(a.frequency - b.frequency)) AS mean_difference
    FROM stops a JOIN stops b USING (dependency) GROUP BY ALL
)
SELECT dependency, count(*) AS stop_count, avg(frequency) AS mean_frequency, median(frequency) AS median_frequency,
       mean_difference / nullif(2 * avg(frequency), 0) AS gini
FROM stops JOIN spread USING (dependency) GROUP BY dependency, mean_difference
