SELECT c.*, nom_department, nom_department_breton FROM communes c JOIN departments USING (department_id)
