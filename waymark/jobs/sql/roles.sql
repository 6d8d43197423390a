SELECT * FROM (VALUES (1::BIGINT, 'admin'), (2, 'visiteur'), (3, 'prestataire')) AS seeded(role_id, nom_role)
