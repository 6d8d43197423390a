SELECT request_id, site_id, nom_site, s.description, nom_commune, nom_department, localisation_approximative
FROM $requests JOIN $public_sites s USING (site_id) WHERE kind = 'get_site'
