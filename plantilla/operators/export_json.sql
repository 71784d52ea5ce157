-- The department headcount as one JSON object per department.
WITH counts AS (
    SELECT d.id_departamento, d.nombre AS departamento, count(e.id_empleado) AS total
    FROM departamentos d
    LEFT JOIN puestos p ON p.id_departamento = d.id_departamento
    LEFT JOIN empleados e ON e.id_puesto = p.id_puesto AND e.estado = 'activo'
    GROUP BY d.id_departamento, d.nombre
)
SELECT id_departamento, CAST(json_object('departamento', departamento, 'total', total) AS VARCHAR) AS json
FROM counts
