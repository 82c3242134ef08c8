-- The sent document behind each pending notice of sending.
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
SELECT event_id,
       event_ts,
       doc_id,
       doc_type,
       if(doc_id IS NULL, NULL, 'Отправка исходящего сообщения') AS status_text,
       if(doc_id IS NULL, 50001, NULL) AS error_number
FROM first_copies
LEFT JOIN (SELECT * FROM registry WHERE doc_id IS NOT NULL AND doc_type IS NOT NULL)
    ON message_id = json_extract_string(event_raw, '$.EventContent.OutboxMessageMeta.MessageId')
   AND circulation_id = json_extract_string(event_raw, '$.EventContent.OutboxMessageMeta.DocumentCirculationId')
WHERE NOT is_processed AND kind = 'newoutboxmessage'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY doc_id DESC, msg_id DESC) = 1
