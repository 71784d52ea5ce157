"""Plain-Python sequential models of the order-dependent rules, used to check
the distributed implementations row by row."""

from __future__ import annotations

import unicodedata


def fold(text):
    """Folded comparison form: lower case, accents removed, trailing spaces removed."""
    if text is None:
        return None
    stripped = "".join(
        unicodedata.normalize("NFD", ch)[0] if 0xC0 <= ord(ch) < 0x250 else ch for ch in text.rstrip(" ")
    )
    return stripped.lower()


def lockout(attempts, accounts, lock_after=4):
    """Label attempts one by one in seq order.

    ``attempts``: iterable of dicts with seq, username, credential_ok.
    ``accounts``: list of dicts with id_usuario, username, estado,
    intentos_fallidos, bloqueado. Returns {seq: (id, resultado, count, locked)}.
    """
    by_name = {}
    for a in accounts:
        by_name.setdefault(fold(a["username"]), []).append(a)
    state = {a["id_usuario"]: [a["intentos_fallidos"] or 0, bool(a["bloqueado"])] for a in accounts}
    out = {}
    seen = set()
    for at in sorted(attempts, key=lambda r: r["seq"]):
        if at["seq"] in seen:
            continue
        seen.add(at["seq"])
        matches = by_name.get(fold(at["username"]), []) if at["username"] is not None else []
        if not matches:
            out[at["seq"]] = (None, "Usuario no encontrado", None, None)
            continue
        if len(matches) > 1:
            out[at["seq"]] = (None, "error", None, None)
            continue
        acc = matches[0]
        st = state[acc["id_usuario"]]
        if acc["estado"] != "activo":
            out[at["seq"]] = (acc["id_usuario"], "Usuario inactivo", st[0], st[1])
        elif st[1]:
            out[at["seq"]] = (acc["id_usuario"], "Usuario bloqueado", st[0], st[1])
        elif at["credential_ok"] is True:
            st[0] = 0
            out[at["seq"]] = (acc["id_usuario"], "Login exitoso", 0, False)
        else:
            st[0] += 1
            if st[0] >= lock_after:
                st[1] = True
            out[at["seq"]] = (acc["id_usuario"], "Contraseña incorrecta", st[0], st[1])
    return out


def admit(requests, taken, keys):
    """Sequential admission: a request is accepted when none of its non-NULL
    keys is taken; accepted keys become taken. ``requests`` are dicts with
    ``seq``, ``eligible`` and the key fields; ``taken`` maps key -> set."""
    taken = {k: set(v) for k, v in taken.items()}
    accepted = []
    for r in sorted(requests, key=lambda x: x["seq"]):
        if not r["eligible"]:
            continue
        if any(r[k] is not None and r[k] in taken[k] for k in keys):
            continue
        accepted.append(r["seq"])
        for k in keys:
            if r[k] is not None:
                taken[k].add(r[k])
    return accepted


def maintenance(requests, stored, positions):
    """Employee requests applied one at a time. ``requests``: dicts with seq,
    accion, id_empleado, valido, codigo_empleado, dpi, id_puesto (normalized).
    ``stored``: {id: (code, dpi)}, codes possibly repeated. A created employee has the
    next id from then on. Returns {seq: resultado}."""
    holders_code, holders_dpi = {}, {}
    current = {}
    for i, (c, d) in stored.items():
        holders_code.setdefault(fold(c), set()).add(("e", i))
        holders_dpi.setdefault(fold(d), set()).add(("e", i))
        current[("e", i)] = (fold(c), fold(d))
    out, known = {}, set(stored)
    for r in sorted(requests, key=lambda x: x["seq"]):
        acc = r["accion"]
        if acc == "eliminar":
            out[r["seq"]] = "desactivado" if r["id_empleado"] in known else "id_desconocido"
            continue
        if acc == "editar" and r["id_empleado"] not in known:
            out[r["seq"]] = "id_desconocido"
            continue
        if not r["valido"]:
            out[r["seq"]] = "dato_invalido"
            continue
        target = ("e", max(known) + 1 if acc == "crear" else r["id_empleado"])
        code, dpi = fold(r["codigo_empleado"]), fold(r["dpi"])
        if holders_code.get(code, set()) - {target}:
            out[r["seq"]] = "codigo_duplicado"
        elif holders_dpi.get(dpi, set()) - {target}:
            out[r["seq"]] = "dpi_duplicado"
        elif r["id_puesto"] is not None and r["id_puesto"] not in positions:
            out[r["seq"]] = "puesto_desconocido"
        else:
            out[r["seq"]] = "creado" if acc == "crear" else "actualizado"
            if target in current:
                old_code, old_dpi = current[target]
                holders_code[old_code].discard(target)
                holders_dpi[old_dpi].discard(target)
            current[target] = (code, dpi)
            known.add(target[1])
            holders_code.setdefault(code, set()).add(target)
            holders_dpi.setdefault(dpi, set()).add(target)
    return out
