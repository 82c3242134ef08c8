-- How often and how far each mailbox's events arrive out of time order.
WITH first_copies AS (
    SELECT *,
           lower(rtrim(event_type, ' ')) AS kind,
           CASE WHEN regexp_full_match(
                    event_datetime, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_cast(regexp_extract(event_datetime, '^.{10}(T.{8}(\.\d{1,6})?)?') AS TIMESTAMP)
                     - coalesce(try_cast(regexp_extract(event_datetime, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0 days')
                     + coalesce(try_cast(regexp_extract(event_datetime, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0 days')
           END AS event_ts
    FROM inbox
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY page_seq, pos) = 1
),
delays AS (
    SELECT box_id,
           epoch_us(max(event_ts) OVER (PARTITION BY box_id ORDER BY page_seq, pos)) - epoch_us(event_ts) AS micros
    FROM first_copies
)
SELECT box_id,
       count(*) AS event_count,
       count(*) FILTER (micros IS NULL) AS untimed_events,
       count(*) FILTER (micros > 0) AS late_events,
       count(*) FILTER (micros > 3600000000) AS late_over_hour,
       coalesce(max(micros), 0) // 1000000 AS max_late_seconds
FROM delays
GROUP BY box_id
