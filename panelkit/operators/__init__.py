"""Generic DataFrame operators for entity x date tables.

Operators take column names as arguments and know nothing about epidemics; the analyses
in ``panelkit.plans`` supply the names and literals.
"""
