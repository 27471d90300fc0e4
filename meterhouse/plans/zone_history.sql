-- The type-2 history of the zone lookup, built at once.
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM zone_extracts)
    WINDOW in_order AS (PARTITION BY location_id ORDER BY extracted_at)
    QUALIFY row_number() OVER in_order = 1
         OR borough IS DISTINCT FROM lag(borough) OVER in_order
         OR zone_name IS DISTINCT FROM lag(zone_name) OVER in_order
         OR service_zone IS DISTINCT FROM lag(service_zone) OVER in_order
)
SELECT location_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY location_id ORDER BY extracted_at) AS valid_to,
       valid_to IS NULL AS is_current, borough, zone_name, service_zone
FROM starts
