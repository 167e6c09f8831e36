-- Each tail or registration as it was written, and the form in which it is compared.
-- DuckDB's upper() maps one letter to one letter, whereas Unicode's full mapping turns ß into SS.
SELECT written,
       upper(replace(regexp_replace(written, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), 'ß', 'ss'))
           AS normalised
FROM (
    SELECT tail AS written FROM reports
    UNION SELECT registration FROM aircraft_registry
    UNION SELECT registration FROM registry_updates
    UNION SELECT 'UNKNOWN'
)
