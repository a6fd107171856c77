"""Column expressions: raw formats, geodesy, the hexagon grid and text rules."""
