-- The final alerts on sent orders without a response within 24 hours.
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
sendings AS (
    SELECT json_extract_string(event_raw, '$.EventContent.OutboxMessageMeta.DocumentCirculationId') AS circulation_id,
           min(event_ts) AS sent_at
    FROM first_copies
    WHERE kind = 'newoutboxmessage'
    GROUP BY circulation_id
),
answers AS (
    SELECT json_extract_string(event_raw, '$.EventContent.InboxMessageMeta.DocumentCirculationId') AS circulation_id,
           min(event_ts) AS answered_at
    FROM first_copies
    WHERE kind = 'newinboxmessage' AND 'ordrsp' = lower(rtrim(
        json_extract_string(event_raw, '$.EventContent.InboxMessageMeta.DocumentDetails.DocumentType'), ' '))
    GROUP BY circulation_id
)
SELECT circulation_id, sent_at, answered_at, if(answered_at IS NULL, 'UNANSWERED', 'ANSWERED_LATE') AS alert
FROM sendings
LEFT JOIN answers USING (circulation_id)
WHERE circulation_id IN (SELECT circulation_id FROM registry WHERE lower(rtrim(doc_type, ' ')) = 'tp_storerequests')
  AND sent_at + INTERVAL 24 HOURS < (SELECT max(event_ts) FROM first_copies)
  AND (answered_at IS NULL OR answered_at > sent_at + INTERVAL 24 HOURS)
