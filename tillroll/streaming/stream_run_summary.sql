-- uses: route_files
SELECT
    time_bucket(INTERVAL 8 HOUR, uploaded_at) AS window_start, route, count(*) AS files,
    sum(size_bytes)::BIGINT AS size_bytes, max(size_bytes) AS largest_bytes
FROM landing_files
JOIN route_files USING (file_id)
GROUP BY ALL
