SELECT aircraft_registry.* REPLACE (normalised AS registration)
FROM aircraft_registry LEFT JOIN normalised_tails ON written = registration
