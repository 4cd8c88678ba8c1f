"""Reference SQL for the jobs, used to check them against an independent engine.

Each ``<name>.sql`` file beside the jobs computes one relation over the stored
tables (registered under their own names). A first line ``-- uses: a, b``
names the relations it builds on; :func:`reference_sql` inlines those as
common table expressions, in dependency order, to give one runnable query.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "engagekit.plans"


def _text(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def available() -> list[str]:
    """Names of every relation with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(_PACKAGE).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """One self-contained query computing relation ``name``."""
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _uses(_text(n)):
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(_text(n))}\n)" for n in order[:-1]]
    final = _body(_text(name))
    if not ctes:
        return final
    if final[:5].upper() == "WITH ":
        # The relation has its own common table expressions: continue the list.
        return "WITH " + ",\n".join(ctes) + ",\n" + final[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + final
