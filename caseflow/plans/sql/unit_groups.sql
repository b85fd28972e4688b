-- uses: text_forms
-- The work group that each text stands for when it names a unit.
SELECT
    raw,
    CASE
        WHEN clean = '' THEN NULL
        WHEN canonical LIKE '%gestion control%' AND canonical LIKE '%ambiental%' THEN 'Gestión Control - Ambiental'
        WHEN canonical LIKE '%gestion juridica%' AND canonical LIKE '%ambiental%' THEN 'Gestión Jurídica - Ambiental'
        WHEN canonical IN ('atencion al ciudadano', 'gestion atencion al ciudadano') THEN 'Atención al ciudadano'
        WHEN canonical = 'atencion al usuario' THEN 'Atención al usuario'
        WHEN canonical = 'gestion documental' THEN 'Gestión documental'
        WHEN canonical IN ('usuario', 'gestion usuario') THEN 'Usuario'
        ELSE tidy
    END AS work_group
FROM text_forms
