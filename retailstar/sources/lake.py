"""The lake layout: one root, three layers, one folder per table."""

from __future__ import annotations

from dataclasses import dataclass

LANDING = "landing"
NORMALIZATION = "normalization"
CONSOLIDATION = "consolidation"


@dataclass(frozen=True)
class Lake:
    """Paths of the landing, normalization and consolidation layers under ``root``."""

    root: str

    def layer(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def table(self, layer: str, name: str) -> str:
        suffix = ".csv" if layer == LANDING else ""
        return f"{self.layer(layer)}/{name}{suffix}"
