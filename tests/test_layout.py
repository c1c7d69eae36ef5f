"""The package and its tests stand on their own."""

import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1]


def test_every_module_imports():
    import importlib

    for path in (ROOT / "zonewise").rglob("*.py"):
        module = ".".join(path.relative_to(ROOT).with_suffix("").parts)
        importlib.import_module(module.removesuffix(".__init__"))
