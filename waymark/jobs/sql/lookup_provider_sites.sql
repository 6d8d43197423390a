SELECT request_id, s.* FROM $requests JOIN $provider_sites s USING (site_id) WHERE kind = 'get_site'
