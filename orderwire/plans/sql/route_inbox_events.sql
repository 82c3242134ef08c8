-- Where each pending event goes, judged by its envelope.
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
pending AS (
    SELECT *, if(kind = 'newinboxmessage', json_extract(event_raw, '$.EventContent.InboxMessageMeta'), NULL) AS meta
    FROM first_copies
    WHERE NOT is_processed
)
SELECT event_id,
       event_ts,
       json_extract_string(meta, '$.MessageId') AS message_id,
       json_extract_string(meta, '$.DocumentCirculationId') AS circulation_id,
       json_extract_string(meta, '$.MessageFormat') AS message_format,
       upper(json_extract_string(meta, '$.DocumentDetails.DocumentType')) AS document_type,
       CASE WHEN kind IN ('newoutboxmessage', 'processingtimesreport', 'messagedelivered', 'recognizemessage',
                          'messagereadbypartner', 'messageundelivered') THEN 'ACK_ONLY'
            WHEN kind IS DISTINCT FROM 'newinboxmessage' THEN 'UNKNOWN_EVENT_TYPE'
            WHEN lower(rtrim(message_format, ' ')) != 'nativexml' THEN 'UNSUPPORTED_FORMAT'
            WHEN rtrim(document_type, ' ') IN ('ORDRSP', 'DESADV', 'STSMSG') THEN rtrim(document_type, ' ')
            ELSE 'UNKNOWN_DOC_TYPE'
       END AS route
FROM pending
