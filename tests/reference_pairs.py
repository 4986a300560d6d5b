"""Which job each reference statement describes: (job name, module, constant).

Modules are under ledgerflow.operators unless the name is a full module path.
"""


def module_path(module: str) -> str:
    return module if "." in module else f"ledgerflow.operators.{module}"
