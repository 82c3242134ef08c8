-- Each event's number of copies, and whether it stays live or is archived.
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
       page_seq,
       pos,
       is_processed,
       copies,
       event_ts::DATE AS event_day,
       if(is_processed AND (SELECT max(event_ts)::DATE FROM first_copies) - event_day > 70, 'archive', 'live') AS tier
FROM first_copies
JOIN (SELECT event_id, count(*) AS copies FROM inbox GROUP BY event_id) USING (event_id)
