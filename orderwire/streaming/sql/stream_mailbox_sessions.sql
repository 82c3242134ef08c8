-- The final bursts of traffic per mailbox, split at silences of over 30 minutes.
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
gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY box_id ORDER BY event_ts) + INTERVAL 30 MINUTES AS opens
    FROM first_copies
    WHERE box_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY box_id ORDER BY event_ts) AS burst FROM gaps
)
SELECT box_id,
       min(event_ts) AS first_ts,
       max(event_ts) AS last_ts,
       count(*) AS event_count,
       count(*) FILTER (kind = 'newinboxmessage') AS inbound_events
FROM numbered
GROUP BY box_id, burst
