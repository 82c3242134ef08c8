-- Each registry row with the ids of its first agreeing confirmation, and the time of its first notice of sending.
WITH attempts AS (
    SELECT DISTINCT attempt_seq, msg_id, box_id, http_status,
           if(http_status = 200 AND json_valid(payload), payload, NULL) AS answer,
           json_extract_string(answer, '$.MessageId') AS given_message_id,
           json_extract_string(answer, '$.DocumentCirculationId') AS given_circulation_id
    FROM send_results
), judged AS (
    SELECT *,
           given_message_id IS NOT NULL AND given_circulation_id IS NOT NULL AS confirms,
           given_message_id = coalesce(message_id, given_message_id)
               AND given_circulation_id = coalesce(circulation_id, given_circulation_id) AS agrees
    FROM registry LEFT JOIN attempts USING (msg_id)
), recorded AS (
    SELECT msg_id,
           coalesce(any_value(message_id), arg_min(given_message_id, attempt_seq) FILTER (agrees)) AS message_id,
           coalesce(any_value(circulation_id), arg_min(given_circulation_id, attempt_seq) FILTER (agrees))
               AS circulation_id,
           count(attempt_seq) AS attempts,
           CASE WHEN count(*) FILTER (confirms) = 0 THEN 'UNCONFIRMED'
                WHEN count(*) FILTER (agrees) = 0 THEN 'CONFLICT'
                WHEN bool_or(judged.message_id IS NULL OR judged.circulation_id IS NULL) THEN 'FILLED'
                ELSE 'KEPT' END AS verdict,
           min(attempt_seq) FILTER (agrees) AS attempt_seq
    FROM judged
    GROUP BY msg_id
), events AS (
    SELECT lower(rtrim(event_type, ' ')) AS kind,
           json_extract_string(event_raw, '$.EventContent.OutboxMessageMeta.MessageId') AS message_id,
           json_extract_string(event_raw, '$.EventContent.OutboxMessageMeta.DocumentCirculationId') AS circulation_id,
           CASE WHEN regexp_full_match(
                    event_datetime, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_cast(regexp_extract(event_datetime, '^.{10}(T.{8}(\.\d{1,6})?)?') AS TIMESTAMP)
                     - coalesce(try_cast(regexp_extract(event_datetime, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0 days')
                     + coalesce(try_cast(regexp_extract(event_datetime, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0 days')
           END AS event_ts
    FROM inbox
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY page_seq, pos) = 1
), sendings AS (
    SELECT message_id, circulation_id, min(event_ts) AS sent_at FROM events WHERE kind = 'newoutboxmessage' GROUP BY ALL
)
SELECT msg_id, message_id, circulation_id, verdict, attempts, attempt_seq, sent_at
FROM recorded LEFT JOIN sendings USING (message_id, circulation_id)
