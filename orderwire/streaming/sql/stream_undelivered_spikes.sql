-- The final six-hour windows in which at least three notices, and a fifth of all, are failures.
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
SELECT date_trunc('hour', event_ts) - to_hours(back) AS window_start,
       count(*) AS notices,
       count(*) FILTER (kind = 'messageundelivered') AS failures,
       failures / notices AS failure_share,
       count(DISTINCT box_id) FILTER (kind = 'messageundelivered') AS failing_boxes
FROM (SELECT *, unnest(range(6)) AS back FROM first_copies)
WHERE event_ts IS NOT NULL AND kind IN ('messagedelivered', 'messageundelivered')
GROUP BY window_start
HAVING failures >= 3 AND 5 * failures >= notices
