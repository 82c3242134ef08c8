-- The final delivery state of each message we sent.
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
)
SELECT json_extract_string(event_raw, '$.EventContent.OutboxMessageMeta.MessageId') AS message_id,
       min(event_ts) FILTER (kind = 'newoutboxmessage') AS sent_at,
       min(event_ts) FILTER (kind = 'messagedelivered') AS delivered_at,
       min(event_ts) FILTER (kind = 'messagereadbypartner') AS read_at,
       count(*) FILTER (kind = 'messageundelivered') AS failures,
       CASE WHEN read_at IS NOT NULL THEN 'READ'
            WHEN delivered_at IS NOT NULL THEN 'DELIVERED'
            WHEN failures > 0 THEN 'FAILED'
            ELSE 'SENT'
       END AS state
FROM first_copies
WHERE event_ts IS NOT NULL
  AND kind IN ('newoutboxmessage', 'messagedelivered', 'messagereadbypartner', 'messageundelivered')
GROUP BY message_id
HAVING message_id IS NOT NULL
