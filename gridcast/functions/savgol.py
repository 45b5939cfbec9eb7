"""Savitzky-Golay coefficients (least-squares polynomial smoothing).

For a window of ``w`` rows and a polynomial of degree ``d``, the fitted values
at the window's rows are ``H y`` with ``H = A (A^T A)^-1 A^T`` and ``A`` the
``w x (d + 1)`` Vandermonde matrix of positions 0..w-1.  Row ``w // 2`` of
``H`` is the interior smoothing kernel; rows before and after it give the
values at the start and end of a series read off the same fit (no padding).
"""

from __future__ import annotations

import numpy as np


def hat_matrix(window: int = 11, degree: int = 2) -> np.ndarray:
    """``H`` for the given window and degree (rows: position to evaluate)."""
    if window % 2 == 0 or window <= degree:
        raise ValueError("window must be odd and larger than the degree")
    x = np.arange(window, dtype=float)
    a = np.vander(x, degree + 1, increasing=True)
    return a @ np.linalg.solve(a.T @ a, a.T)
