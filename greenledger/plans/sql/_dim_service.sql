-- uses: silver
SELECT d.service_id, d.service_name, d.service_family, d.pricing_unit, f.pricing_model
FROM (SELECT DISTINCT service_id, service_name, service_family, pricing_unit FROM silver) d
LEFT JOIN family_pricing f ON f.service_family = d.service_family
