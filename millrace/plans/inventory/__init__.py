"""Low-stock alerts and data lake mirrors built from an inventory database's change log."""
