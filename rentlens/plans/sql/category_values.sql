-- uses: listing_roles
SELECT listing_id, role, unnest([1, 2, 3, 4, 5]) AS field_no,
       unnest(['city', 'furnishing_status', 'area_type', 'tenant_preferred', 'point_of_contact'])
           AS field_name,
       unnest([city, furnishing_status, area_type, tenant_preferred, point_of_contact]) AS level_name
FROM listing_roles
WHERE seed = 42 AND role <> 'dropped'
