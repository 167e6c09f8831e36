-- Every report with its date, its time of day and its numbers parsed; null where they are unreadable.
WITH numbers AS (
    SELECT seq, aircraft_id, report_date, report_time, tail, metar,
           regexp_replace(report_date, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2') AS iso_date,
           if(regexp_full_match(COLUMNS('altitude|speed|heading|lat|lon'),
                                '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*'),
              TRY_CAST(COLUMNS('altitude|speed|heading|lat|lon') AS DOUBLE), NULL)
    FROM reports
)
SELECT seq, aircraft_id, report_date, tail, metar,
       if(regexp_full_match(iso_date, '\d{4}-\d\d-\d\d') AND iso_date >= '0001',
          TRY_CAST(iso_date AS DATE), NULL) AS day,
       if(regexp_full_match(report_time, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'),
          TRY_CAST(report_time AS TIME), NULL) AS clock,
       if(isfinite(COLUMNS('altitude|speed|heading|lat|lon')), COLUMNS('altitude|speed|heading|lat|lon'), NULL)
FROM numbers
