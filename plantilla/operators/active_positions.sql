-- Active positions with a known department, by department then position name.
SELECT p.id_puesto, p.nombre, p.salario_base, p.id_departamento, d.nombre AS departamento,
       row_number() OVER (ORDER BY lower(strip_accents(rtrim(d.nombre))),
                                   lower(strip_accents(rtrim(p.nombre))), p.id_puesto) AS orden
FROM puestos p
JOIN departamentos d ON d.id_departamento = p.id_departamento
WHERE p.estado = 'activo'
