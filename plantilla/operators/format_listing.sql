-- Directory rows as the listing renders them.
SELECT e.id_empleado,
       e.nombres || ' ' || e.apellidos AS nombre,
       CASE WHEN p.nombre IS NULL OR p.nombre = '' THEN 'Sin asignar' ELSE p.nombre END AS puesto_txt,
       CASE WHEN d.nombre IS NULL OR d.nombre = '' THEN 'Sin asignar' ELSE d.nombre END AS departamento_txt,
       'Q ' || format('{:,.2f}', e.salario_base) AS salario_txt,
       strftime(e.fecha_ingreso, '%d/%m/%Y') AS ingreso_txt,
       upper(substr(e.estado, 1, 1)) || substr(e.estado, 2) AS estado_txt
FROM empleados e
LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
LEFT JOIN departamentos d ON d.id_departamento = p.id_departamento
WHERE e.estado <> 'finiquitado'
