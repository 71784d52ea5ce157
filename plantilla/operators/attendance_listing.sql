-- The attendance of 2024-03-15 as the listing shows it.
SELECT a.id_asistencia, e.nombres || ' ' || e.apellidos AS empleado, e.codigo_empleado,
       CASE WHEN coalesce(p.nombre, '') IN ('', '0') THEN 'Sin asignar' ELSE p.nombre END AS puesto_txt,
       coalesce(format('{:02d}:{:02d}', a.hora_entrada // 3600, a.hora_entrada % 3600 // 60), '-') AS entrada_txt,
       coalesce(format('{:02d}:{:02d}', a.hora_salida // 3600, a.hora_salida % 3600 // 60), '-') AS salida_txt,
       coalesce(CAST(a.horas_trabajadas AS VARCHAR) || 'h', '-') AS horas_txt,
       CASE WHEN a.horas_extra > 0 THEN CAST(a.horas_extra AS VARCHAR) || 'h' ELSE '-' END AS extra_txt,
       coalesce(upper(a.estado[1]) || a.estado[2:], '') AS estado_txt,
       CASE WHEN coalesce(a.observaciones, '') IN ('', '0') THEN '-' ELSE a.observaciones END AS observaciones_txt,
       row_number() OVER (ORDER BY lower(strip_accents(rtrim(e.nombres))),
                                   lower(strip_accents(rtrim(e.apellidos))), a.id_asistencia) AS orden
FROM asistencia a
JOIN empleados e ON e.id_empleado = a.id_empleado
LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
WHERE a.fecha = DATE '2024-03-15'
