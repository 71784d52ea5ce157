-- Attendance that approved leave and taken vacations do not explain.
WITH days AS (
    SELECT a.id_asistencia, a.id_empleado, a.fecha, a.estado,
           EXISTS (SELECT 1 FROM permisos p WHERE p.id_empleado = a.id_empleado AND p.estado = 'aprobado'
                   AND a.fecha BETWEEN p.fecha_inicio AND p.fecha_fin) AS on_leave,
           EXISTS (SELECT 1 FROM vacaciones v WHERE v.id_empleado = a.id_empleado AND v.estado IN ('en_curso', 'completado')
                   AND a.fecha BETWEEN v.fecha_inicio_vacacion AND v.fecha_fin_vacacion) AS on_vacation
    FROM asistencia a
), judged AS (
    SELECT id_asistencia, id_empleado, fecha, estado,
           CASE WHEN estado = 'permiso' AND NOT on_leave THEN 'permiso_sin_respaldo'
                WHEN estado = 'vacaciones' AND NOT on_vacation THEN 'vacaciones_sin_respaldo'
                WHEN estado IN ('presente', 'tardanza') AND on_leave THEN 'trabajo_en_permiso'
                WHEN estado IN ('presente', 'tardanza') AND on_vacation THEN 'trabajo_en_vacaciones'
           END AS motivo
    FROM days
)
SELECT * FROM judged WHERE motivo IS NOT NULL
