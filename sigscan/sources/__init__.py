"""Sources: object tables, rule feeds, bulk digest lists and file-tree listings."""
