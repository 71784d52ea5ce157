-- Directory rows matching every word of the search text 'lucía tzul'.
WITH rows AS (
    SELECT e.id_empleado,
           lower(e.codigo_empleado || ' ' || e.nombres || ' ' || e.apellidos || ' ' || coalesce(e.email, '')
                 || ' ' || e.dpi || ' ' || coalesce(p.nombre, '') || ' ' || coalesce(d.nombre, '')) AS t
    FROM empleados e
    LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
    LEFT JOIN departamentos d ON d.id_departamento = p.id_departamento
    WHERE e.estado <> 'finiquitado'
)
SELECT id_empleado FROM rows WHERE contains(t, 'lucía') AND contains(t, 'tzul')
