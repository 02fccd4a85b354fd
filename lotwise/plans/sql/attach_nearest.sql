SELECT listed.*, nearest_m
FROM $located_sites AS listed LEFT JOIN $nearest_site USING (carpark_no)
