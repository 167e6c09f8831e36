WITH last_updates AS (
    SELECT registry_updates.* REPLACE (normalised AS registration)
    FROM registry_updates JOIN normalised_tails ON written = registration
    QUALIFY update_seq = max(update_seq) OVER (PARTITION BY normalised)
)
SELECT 'registry' AS origin, reg_seq AS origin_seq, * EXCLUDE (reg_seq)
FROM normalised_registry ANTI JOIN last_updates USING (registration)
UNION ALL
SELECT 'update', update_seq, * EXCLUDE (update_seq, withdrawn)
FROM last_updates
WHERE withdrawn IS NOT TRUE
