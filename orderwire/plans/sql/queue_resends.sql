-- The attached messages that were refused or not delivered, and of whose arrival nothing tells.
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
           count(*) FILTER (http_status = 200) AS accepted,
           arg_max_null(box_id, attempt_seq) AS box_id,
           doc_id,
           doc_type
    FROM judged
    WHERE doc_id IS NOT NULL
    GROUP BY msg_id, doc_id, doc_type
), events AS (
    SELECT lower(rtrim(event_type, ' ')) AS kind,
           json_extract_string(event_raw, '$.EventContent.OutboxMessageMeta.MessageId') AS about,
           json_extract_string(event_raw, '$.EventContent.InboxMessageMeta.DocumentCirculationId') AS answers,
           json_extract_string(event_raw, '$.EventContent.InboxMessageMeta.DocumentDetails.DocumentType') AS document
    FROM inbox
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY page_seq, pos) = 1
), missing AS (
    SELECT *, (SELECT count(*) FROM events WHERE about = message_id AND kind = 'messageundelivered') AS undelivered
    FROM recorded
    WHERE NOT EXISTS (FROM events WHERE about = message_id AND kind IN ('messagedelivered', 'messagereadbypartner'))
      AND NOT EXISTS (FROM events WHERE answers = circulation_id AND kind = 'newinboxmessage'
                                    AND lower(rtrim(document, ' ')) IN ('ordrsp', 'desadv'))
)
SELECT msg_id,
       doc_id,
       doc_type,
       if(undelivered > 0, 'UNDELIVERED', 'REFUSED') AS reason,
       if(undelivered > 0, undelivered, attempts) AS failures,
       box_id
FROM missing
WHERE undelivered > 0 OR (message_id IS NULL AND attempts > 0 AND accepted = 0)
