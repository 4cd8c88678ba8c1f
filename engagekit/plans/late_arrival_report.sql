-- Comments per platform and load-delay band with the ceil(n/2)-th smallest delay in hours.
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, raw_payload) AS rn
    FROM raw_social_events WHERE entity_type = 'comment')
  WHERE rn = 1),
delays AS (
  SELECT platform,
         epoch_us(ingested_at) - epoch_us(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(TRY_CAST(CASE WHEN platform = 'tiktok'
              THEN json_extract_string(raw_payload, '$.create_time')
              ELSE json_extract_string(raw_payload, '$.created_at') END AS BIGINT))) AS d
  FROM firsts),
banded AS (
  SELECT platform, d,
         CASE WHEN d IS NULL THEN 'unknown' WHEN d < 0 THEN 'future' WHEN d < 86400000000 THEN 'under_1d'
              WHEN d < 7 * 86400000000 THEN '1d_7d' WHEN d < 30 * 86400000000 THEN '7d_30d' ELSE 'over_30d' END AS band
  FROM delays),
ranked AS (
  SELECT platform, band, d, row_number() OVER (PARTITION BY platform, band ORDER BY d) AS r,
         count(*) OVER (PARTITION BY platform, band) AS n
  FROM banded)
SELECT platform, band, CAST(max(n) AS BIGINT) AS comments,
       max(CASE WHEN band <> 'unknown' AND r = CAST(ceil(n / 2.0) AS BIGINT) THEN d / 3600000000.0 END) AS median_delay_hours
FROM ranked GROUP BY platform, band
