-- Consecutive account ids above the current maximum, one per distinct request.
SELECT seq, (SELECT max(id_usuario) FROM usuarios) + row_number() OVER (ORDER BY seq) AS id_usuario
FROM (SELECT DISTINCT seq FROM account_requests)
