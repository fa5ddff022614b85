-- uses: read_records
SELECT product, red_cell, platelet, plasma,
    red_cell::INTEGER + platelet::INTEGER + plasma::INTEGER AS classes,
    count(*) AS records, count(DISTINCT hospital) AS hospitals
FROM read_records
GROUP BY ALL
