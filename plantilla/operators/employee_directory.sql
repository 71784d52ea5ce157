-- Employees not settled out with position and department names, in name order.
SELECT e.id_empleado, e.codigo_empleado, e.nombres, e.apellidos, e.dpi, e.email, e.id_puesto,
       e.salario_base, e.estado, p.nombre AS puesto, d.nombre AS departamento,
       row_number() OVER (ORDER BY lower(strip_accents(rtrim(e.nombres))),
                                   lower(strip_accents(rtrim(e.apellidos))), e.id_empleado) AS orden
FROM empleados e
LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
LEFT JOIN departamentos d ON d.id_departamento = p.id_departamento
WHERE e.estado <> 'finiquitado'
