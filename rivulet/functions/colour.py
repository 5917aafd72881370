"""Colour-space conversions as SQL expressions.

The formulas are written once, as SQL text, so the same expressions serve DataFrame
code (``F.expr``), pipeline stages (``SQLTransformer``) and, with a different literal
style, DuckDB reference queries. Every constant is a double literal; in Spark SQL a
bare ``16./116`` would be a decimal.
"""

from __future__ import annotations

import numpy as np

# sRGB gamma: threshold, offset and divisor, linear-segment slope and exponent.
GAMMA_THRESHOLD, GAMMA_OFFSET, GAMMA_SCALE, GAMMA_SLOPE, GAMMA_EXPONENT = 0.04045, 0.055, 1.055, 12.92, 2.4
# Inverse gamma threshold on linear values.
INVERSE_GAMMA_THRESHOLD = 0.0031308
# Linear sRGB to CIE XYZ (rows X, Y, Z) and the D65 reference white.
RGB_TO_XYZ = [[0.412453, 0.357580, 0.180423],
              [0.212671, 0.715160, 0.072169],
              [0.019334, 0.119193, 0.950227]]
WHITE_D65 = (0.95047, 1.0, 1.08883)
# CIE L*a*b* companding: cube-root threshold, linear slope, offset 16/116; scale factors.
LAB_EPSILON, LAB_KAPPA, LAB_OFFSET = 0.008856, 7.787, 16.0 / 116.0
LAB_L_SCALE, LAB_L_SHIFT, LAB_A_SCALE, LAB_B_SCALE = 116.0, 16.0, 500.0, 200.0

XYZ_TO_RGB = np.linalg.inv(np.array(RGB_TO_XYZ)).tolist()


def _spark_lit(v: float) -> str:
    return f"{float(v)!r}D"


def _duck_lit(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def _lab_parts(r: str, g: str, b: str, lit, scale_bytes: bool):
    def unit(c):
        return f"(CAST({c} AS DOUBLE) / {lit(255)})" if scale_bytes else f"CAST({c} AS DOUBLE)"

    def linear(c):
        u = unit(c)
        return (f"(CASE WHEN {u} > {lit(GAMMA_THRESHOLD)} THEN "
                f"pow(({u} + {lit(GAMMA_OFFSET)}) / {lit(GAMMA_SCALE)}, {lit(GAMMA_EXPONENT)}) "
                f"ELSE {u} / {lit(GAMMA_SLOPE)} END)")

    lin = [linear(c) for c in (r, g, b)]

    def xyz(row):
        m = RGB_TO_XYZ[row]
        s = " + ".join(f"{lit(m[k])} * {lin[k]}" for k in range(3))
        return f"(({s}) / {lit(WHITE_D65[row])})"

    def f(t):
        return (f"(CASE WHEN {t} > {lit(LAB_EPSILON)} THEN cbrt({t}) "
                f"ELSE {lit(LAB_KAPPA)} * {t} + {lit(LAB_OFFSET)} END)")

    fx, fy, fz = (f(xyz(i)) for i in range(3))
    return {"labL": f"{lit(LAB_L_SCALE)} * {fy} - {lit(LAB_L_SHIFT)}",
            "labA": f"{lit(LAB_A_SCALE)} * ({fx} - {fy})",
            "labB": f"{lit(LAB_B_SCALE)} * ({fy} - {fz})"}


def lab_expressions(r: str = "R", g: str = "G", b: str = "B", input_bytes: bool = True,
                    dialect: str = "spark") -> dict[str, str]:
    """SQL for labL, labA, labB from colour columns (0-255 bytes, or 0-1 when not bytes)."""
    lit = _spark_lit if dialect == "spark" else _duck_lit
    return _lab_parts(r, g, b, lit, input_bytes)


def lab_statement(r: str = "R", g: str = "G", b: str = "B", input_bytes: bool = True) -> str:
    """A ``SQLTransformer`` statement adding labL, labA, labB to ``__THIS__``."""
    cols = ", ".join(f"{e} AS {n}" for n, e in lab_expressions(r, g, b, input_bytes).items())
    return f"SELECT *, {cols} FROM __THIS__"


def hsv_expressions(r: str = "R", g: str = "G", b: str = "B", input_bytes: bool = True,
                    dialect: str = "spark") -> dict[str, str]:
    """SQL for H, S, V in 0-1. Grey has H = S = 0; a negative hue wraps by adding 1."""
    lit = _spark_lit if dialect == "spark" else _duck_lit
    unit = (lambda c: f"(CAST({c} AS DOUBLE) / {lit(255)})") if input_bytes else (lambda c: f"CAST({c} AS DOUBLE)")
    rr, gg, bb = unit(r), unit(g), unit(b)
    mx, mn = f"greatest({rr}, {gg}, {bb})", f"least({rr}, {gg}, {bb})"
    delta = f"({mx} - {mn})"
    h = (f"(CASE WHEN {rr} > {gg} AND {rr} > {bb} THEN ({gg} - {bb}) / {delta} "
         f"WHEN {gg} > {bb} THEN {lit(2)} + ({bb} - {rr}) / {delta} "
         f"ELSE {lit(4)} + ({rr} - {gg}) / {delta} END) / {lit(6)}")
    hue = (f"CASE WHEN {delta} = {lit(0)} THEN {lit(0)} "
           f"WHEN {h} < {lit(0)} THEN {h} + {lit(1)} ELSE {h} END")
    sat = f"CASE WHEN {delta} = {lit(0)} THEN {lit(0)} ELSE {delta} / {mx} END"
    return {"H": hue, "S": sat, "V": mx}


def lab_to_rgb_expressions(l: str = "labL", a: str = "labA", b: str = "labB") -> dict[str, str]:
    """SQL for R, G, B (doubles 0-255, clipped to the gamut) from L*a*b*: every step inverted."""
    lit = _spark_lit
    fy = f"(({l} + {lit(LAB_L_SHIFT)}) / {lit(LAB_L_SCALE)})"
    fx = f"({fy} + {a} / {lit(LAB_A_SCALE)})"
    fz = f"({fy} - {b} / {lit(LAB_B_SCALE)})"

    def finv(t):
        return (f"(CASE WHEN pow({t}, {lit(3)}) > {lit(LAB_EPSILON)} THEN pow({t}, {lit(3)}) "
                f"ELSE ({t} - {lit(LAB_OFFSET)}) / {lit(LAB_KAPPA)} END)")

    xyz = [f"({finv(fx)} * {lit(WHITE_D65[0])})", f"({finv(fy)} * {lit(WHITE_D65[1])})",
           f"({finv(fz)} * {lit(WHITE_D65[2])})"]

    def channel(row):
        m = XYZ_TO_RGB[row]
        t = "(" + " + ".join(f"{lit(m[k])} * {xyz[k]}" for k in range(3)) + ")"
        gamma = (f"(CASE WHEN {t} > {lit(INVERSE_GAMMA_THRESHOLD)} THEN "
                 f"{lit(GAMMA_SCALE)} * pow({t}, {lit(1.0 / GAMMA_EXPONENT)}) - {lit(GAMMA_OFFSET)} "
                 f"ELSE {lit(GAMMA_SLOPE)} * {t} END)")
        return f"least(greatest({gamma}, {lit(0)}), {lit(1)}) * {lit(255)}"

    return {"R": channel(0), "G": channel(1), "B": channel(2)}
