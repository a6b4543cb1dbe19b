"""The collaboration graph of artists credited on the same track."""
