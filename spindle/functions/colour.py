"""Colour-space conversions as native column expressions (sRGB, CIELAB
with a D65 white point, HSV). All arithmetic is in doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# sRGB (linear) to CIE XYZ matrix rows, and the D65 reference white (X, Z).
RGB_TO_XYZ = [
    (0.412453, 0.357580, 0.180423),
    (0.212671, 0.715160, 0.072169),
    (0.019334, 0.119193, 0.950227),
]
WHITE_X = 0.95047
WHITE_Z = 1.08883
# CIELAB constants: the cube-root threshold, the linear slope and offset.
LAB_EPSILON = 0.008856
LAB_KAPPA = 7.787
LAB_OFFSET = 16.0 / 116.0
# sRGB gamma: threshold, linear divisor, offset and exponent.
SRGB_THRESHOLD = 0.04045
SRGB_LINEAR_DIV = 12.92
SRGB_OFFSET = 0.055
SRGB_EXPONENT = 2.4


def _unit(c: Column, input_bytes: bool) -> Column:
    c = c.cast("double")
    return c / 255.0 if input_bytes else c


def _d(x: float) -> str:
    """A double literal in SQL text."""
    return f"{x!r}D"


def lab_sql(r: str, g: str, b: str, input_bytes: bool = True) -> tuple[str, str, str]:
    """SQL expressions for (L, a, b) of an sRGB colour, given SQL
    expressions for its channels (bytes 0..255 or units 0..1).

    The same text serves DataFrame columns (via ``F.expr``) and saved
    pipeline stages, so the conversion has one definition.
    """
    def unit(c):
        return f"(CAST({c} AS DOUBLE) / 255.0D)" if input_bytes else f"CAST({c} AS DOUBLE)"

    def linear(c):
        u = unit(c)
        return (f"(CASE WHEN {u} > {_d(SRGB_THRESHOLD)} "
                f"THEN pow(({u} + {_d(SRGB_OFFSET)}) / {_d(1 + SRGB_OFFSET)}, {_d(SRGB_EXPONENT)}) "
                f"ELSE {u} / {_d(SRGB_LINEAR_DIV)} END)")

    def f(t):
        return (f"(CASE WHEN {t} > {_d(LAB_EPSILON)} THEN pow({t}, 1.0D / 3.0D) "
                f"ELSE {_d(LAB_KAPPA)} * {t} + {_d(LAB_OFFSET)} END)")

    lr, lg, lb = linear(r), linear(g), linear(b)
    (x1, x2, x3), (y1, y2, y3), (z1, z2, z3) = RGB_TO_XYZ
    x = f"(({_d(x1)} * {lr} + {_d(x2)} * {lg} + {_d(x3)} * {lb}) / {_d(WHITE_X)})"
    y = f"({_d(y1)} * {lr} + {_d(y2)} * {lg} + {_d(y3)} * {lb})"
    z = f"(({_d(z1)} * {lr} + {_d(z2)} * {lg} + {_d(z3)} * {lb}) / {_d(WHITE_Z)})"
    fx, fy, fz = f(x), f(y), f(z)
    return (f"116.0D * {fy} - 16.0D", f"500.0D * ({fx} - {fy})", f"200.0D * ({fy} - {fz})")


def lab_columns(r: str, g: str, b: str, input_bytes: bool = True
                ) -> tuple[Column, Column, Column]:
    """(L, a, b) columns of the sRGB colour in columns ``r``, ``g``, ``b``."""
    return tuple(F.expr(e) for e in lab_sql(f"`{r}`", f"`{g}`", f"`{b}`", input_bytes))


def _f_inverse(t: Column) -> Column:
    return F.when(F.pow(t, 3.0) > LAB_EPSILON, F.pow(t, 3.0)).otherwise((t - LAB_OFFSET) / LAB_KAPPA)


def _delinearise(c: Column) -> Column:
    threshold = SRGB_THRESHOLD / SRGB_LINEAR_DIV
    return F.when(c > threshold,
                  (1 + SRGB_OFFSET) * F.pow(c, 1.0 / SRGB_EXPONENT) - SRGB_OFFSET
                  ).otherwise(c * SRGB_LINEAR_DIV)


def _invert3(m):
    (a, b, c), (d, e, f), (g, h, i) = m
    det = a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
    return [
        ((e * i - f * h) / det, (c * h - b * i) / det, (b * f - c * e) / det),
        ((f * g - d * i) / det, (a * i - c * g) / det, (c * d - a * f) / det),
        ((d * h - e * g) / det, (b * g - a * h) / det, (a * e - b * d) / det),
    ]


XYZ_TO_RGB = _invert3(RGB_TO_XYZ)


def rgb_from_lab(lab_l: Column, lab_a: Column, lab_b: Column
                 ) -> tuple[Column, Column, Column]:
    """The exact inverse of :func:`lab_columns`, as bytes clipped to 0..255
    (not rounded)."""
    fy = (lab_l.cast("double") + 16.0) / 116.0
    fx = fy + lab_a.cast("double") / 500.0
    fz = fy - lab_b.cast("double") / 200.0
    x = _f_inverse(fx) * WHITE_X
    y = _f_inverse(fy)
    z = _f_inverse(fz) * WHITE_Z
    out = []
    for row in XYZ_TO_RGB:
        lin = row[0] * x + row[1] * y + row[2] * z
        c = _delinearise(lin) * 255.0
        out.append(F.least(F.greatest(c, F.lit(0.0)), F.lit(255.0)))
    return tuple(out)


def hsv_columns(r: Column, g: Column, b: Column, input_bytes: bool = True
                ) -> tuple[Column, Column, Column]:
    """(h, s, v), each in 0..1."""
    r, g, b = (_unit(c, input_bytes) for c in (r, g, b))
    v = F.greatest(r, g, b)
    d = v - F.least(r, g, b)
    six_h = (F.when((r > g) & (r > b), (g - b) / d)
              .when(g > b, 2.0 + (b - r) / d)
              .otherwise(4.0 + (r - g) / d))
    h = six_h / 6.0
    h = F.when(d == 0, F.lit(0.0)).otherwise(F.when(h < 0, h + 1.0).otherwise(h))
    s = F.when(d == 0, F.lit(0.0)).otherwise(d / v)
    return h, s, v
