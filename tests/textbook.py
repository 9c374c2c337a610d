"""Brute-force, in-memory reference implementations of textbook statistics, sharing no code with the library."""

import itertools
import math
from collections.abc import Callable

import numpy as np
import pandas as pd

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)
_normal_cdf = np.vectorize(lambda z: (1 + math.erf(z / math.sqrt(2))) / 2)


def _quadrature(
    low: float, high: float, n_panels: int
) -> tuple[np.ndarray, np.ndarray]:
    edges, width = np.linspace(low, high, n_panels, endpoint=False, retstep=True)
    return (edges[:, None] + (_NODES + 1) * width / 2).ravel(), np.tile(
        _WEIGHTS * width / 2, n_panels
    )


def _upper_tail(log_density_of_log: Callable, statistic: float) -> float:
    log_nodes, weights = _quadrature(math.log(max(statistic, 1e-40)), 90, 2000)
    return max(np.exp(log_density_of_log(log_nodes)) @ weights, 2.2e-16)


def f_tail(f: float, df1: float, df2: float) -> float:
    a, b = df1 / 2, df2 / 2
    log_constant = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return _upper_tail(
        lambda u: log_constant + a * u - (a + b) * np.logaddexp(0, u), f * df1 / df2
    )


def t_tail(t: float, df: float) -> float:
    return f_tail(t * t, 1, df)


def chi_square_tail(statistic: float, df: float) -> float:
    return _upper_tail(
        lambda u: df / 2 * u - np.exp(u) - math.lgamma(df / 2), statistic / 2
    )


def studentized_range_tail(q: float, n_means: int, df: float | None) -> float:
    z, z_weights = _quadrature(-8, 8, 3)
    sd, sd_weights = np.ones(1), np.ones(1)
    if df is not None:
        sd, weights = _quadrature(
            max(0, 1 - 6 / math.sqrt(df)), 1 + 6 / math.sqrt(df), 3 if df > 8 else 30
        )
        log_constant = math.log(2) + df / 2 * math.log(df / 2) - math.lgamma(df / 2)
        sd_weights = weights * np.exp(
            log_constant + (df - 1) * np.log(sd) - df * sd**2 / 2
        )
    in_range_prob = (_normal_cdf(z) - _normal_cdf(z - q * sd[:, None])) ** (n_means - 1)
    return max(
        1
        - n_means
        * sd_weights
        @ in_range_prob
        @ (z_weights * np.exp(-z * z / 2))
        / math.sqrt(2 * math.pi),
        0.0001,
    )


def critical_value(survival_fn: Callable[[float], float]) -> float:
    low, high = 1.0, 65.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if survival_fn(middle) > 0.05 else (low, middle)
    return low


def t_critical(df: float | None) -> float:
    return critical_value(
        lambda t: math.erfc(t / math.sqrt(2)) if df is None else t_tail(t, df)
    )


def paired_t_test(totals: pd.DataFrame, measure: str) -> tuple:
    paired_scores = totals.pivot_table(measure, "participant_id", "social_scenario")[
        [1, 2]
    ].dropna()
    x = paired_scores[1]
    y = paired_scores[2]
    n = len(paired_scores)
    mean_diff, se = (x - y).mean(), (x - y).sem()
    margin = se * t_critical(n - 1)
    result = (
        mean_diff,
        mean_diff / se,
        n - 1,
        t_tail(mean_diff / se, n - 1),
        mean_diff - margin,
        mean_diff + margin,
    )
    return n, x.mean(), x.std(), y.mean(), y.std(), *result


def pearson_test(pairs: pd.DataFrame) -> tuple:
    x, y = pairs.dropna().to_numpy().T
    n, r = len(x), np.corrcoef(x, y)[0, 1]
    t = r * math.sqrt((n - 2) / (1 - r * r))
    margin = t_critical(None) / math.sqrt(n - 3)
    return (
        n,
        r,
        t,
        n - 2,
        t_tail(t, n - 2),
        math.tanh(math.atanh(r) - margin),
        math.tanh(math.atanh(r) + margin),
    )


def spearman_test(pairs: pd.DataFrame) -> list[tuple]:
    ranks = pairs.dropna().rank()
    n = len(ranks)
    if n < 3:
        return []
    if ranks.nunique().min() == 1:
        return [(n, None, None, None)]
    rho = ranks.corr().iloc[0, 1]
    p = (
        t_tail(rho * math.sqrt((n - 2) / (1 - rho * rho)), n - 2)
        if abs(rho) < 1 - 1e-12
        else 2.2e-16
    )
    return [(n, rho, (n**3 - n) * (1 - rho) / 6, p)]


def sequential_anova(
    rows: pd.DataFrame, response: str, factors: list[str]
) -> list[tuple]:
    y = rows[response].to_numpy()
    design = np.ones((len(rows), 1))
    fits = []
    for factor in [None, *factors]:
        if factor:
            design = np.hstack([design, pd.get_dummies(rows[factor]).to_numpy(float)])
        solution, _, rank, _ = np.linalg.lstsq(design, y, rcond=1e-9)
        fits.append((rank, np.sum((y - design @ solution) ** 2)))
    df_error = len(y) - fits[-1][0]
    ss_error = fits[-1][1]
    table = [("residuals", df_error, ss_error, ss_error / df_error, None, None)]
    for factor, (reduced_fit, full_fit) in zip(
        factors, itertools.pairwise(fits), strict=True
    ):
        df = full_fit[0] - reduced_fit[0]
        ss = reduced_fit[1] - full_fit[1]
        if df:
            f = ss / df / (ss_error / df_error)
            table.append((factor, df, ss, ss / df, f, f_tail(f, df, df_error)))
    return table


def tukey_hsd(rows: pd.DataFrame, response: str, factor: str) -> list[tuple]:
    _, df, _, mse, _, _ = sequential_anova(rows, response, [factor])[0]
    groups = dict(list(rows.groupby(factor)[response]))
    q_critical = critical_value(lambda q: studentized_range_tail(q, len(groups), df))
    table = []
    for a, b in itertools.combinations(sorted(groups), 2):
        diff = groups[b].mean() - groups[a].mean()
        se = math.sqrt(mse / 2 * (1 / len(groups[a]) + 1 / len(groups[b])))
        p = studentized_range_tail(abs(diff) / se, len(groups), df)
        table.append((a, b, diff, diff - q_critical * se, diff + q_critical * se, p))
    return table


def repeated_measures(
    rows: pd.DataFrame, factor: str, levels: list, measure: str
) -> tuple[tuple, tuple]:
    """Return the repeated-measures ANOVA row and the sphericity test row."""
    cells = rows.groupby(["participant_id", factor])[measure]
    scores = cells.first()[cells.size() == 1].unstack()[levels].dropna().to_numpy()
    (n, k), centred = scores.shape, scores - scores.mean()
    d = k - 1
    ss_effect = n * np.sum(centred.mean(axis=0) ** 2)
    ss_error = np.sum(
        (centred - centred.mean(axis=0) - centred.mean(axis=1, keepdims=True)) ** 2
    )
    f = (ss_effect / d) / (ss_error / (d * (n - 1)))
    anova = (
        n,
        d,
        d * (n - 1),
        f,
        f_tail(f, d, d * (n - 1)),
        ss_effect / np.sum(centred**2),
    )

    contrasts = np.linalg.qr(np.vander(np.arange(k), increasing=True)).Q[:, 1:]
    covariance = np.cov(scores @ contrasts, rowvar=False)
    w = np.linalg.det(covariance) / (np.trace(covariance) / d) ** d
    mauchly_p = chi_square_tail(
        -(n - 1 - (2 * d * d + d + 2) / (6 * d)) * math.log(w), d * (d + 1) / 2 - 1
    )
    gg = np.trace(covariance) ** 2 / (d * np.trace(covariance @ covariance))
    hf = (n * d * gg - 2) / (d * (n - 1 - d * gg))
    p_gg, p_hf = (
        f_tail(f, d * epsilon, d * (n - 1) * epsilon) for epsilon in (gg, min(hf, 1))
    )
    return anova, (w, mauchly_p, gg, p_gg, hf, p_hf)


class MixedModel:
    """A random-intercept model fitted with each participant's full covariance matrix."""

    def __init__(self, rows, response, factors, interaction=False, restricted=True):
        self.rows = rows.dropna(
            subset=["participant_id", response, *factors]
        ).reset_index(drop=True)
        self.levels = {factor: sorted(self.rows[factor].unique()) for factor in factors}
        self._interaction = interaction
        self._restricted = restricted
        design = self.design(self.rows)
        self.terms, self.x, self.y = (
            list(design),
            design.to_numpy(),
            self.rows[response].to_numpy(),
        )
        group_indices = list(self.rows.groupby("participant_id").indices.values())
        self.n_participants = len(group_indices)
        self._stacks = [
            np.array(list(same_size_groups))
            for _, same_size_groups in itertools.groupby(
                sorted(group_indices, key=len), key=len
            )
        ]

        variance_ratio = self._search()
        self.residual_var = self._scale(variance_ratio)
        self.participant_var = variance_ratio * self.residual_var
        self._variances = np.array([self.residual_var, self.participant_var])
        self.criterion, self.estimates, self.covariance, _ = self._evaluate(
            self._variances
        )
        self.errors = np.sqrt(np.diag(self.covariance))

    def design(self, rows: pd.DataFrame) -> pd.DataFrame:
        encodings = [
            {
                f"{factor}={level}": 1.0 * (rows[factor] == level)
                - (rows[factor] == levels[-1])
                for level in levels[:-1]
            }
            for factor, levels in self.levels.items()
        ]
        if self._interaction:
            encodings.append(
                {
                    f"{a}:{b}": encodings[0][a] * encodings[1][b]
                    for a in encodings[0]
                    for b in encodings[1]
                }
            )
        columns = {
            name: column for encoding in encodings for name, column in encoding.items()
        }
        return pd.DataFrame({"intercept": 1.0, **columns}, index=rows.index)

    def _blocks(self, variances):
        for indices in self._stacks:
            size = indices.shape[1]
            yield self.x[indices], self.y[indices], variances[0] * np.eye(
                size
            ) + variances[1] * np.ones((size, size))

    def _evaluate(self, variances):
        blocks = [(x, y, np.linalg.inv(v)) for x, y, v in self._blocks(variances)]
        covariance = np.linalg.inv(
            sum((x.mT @ w @ x).sum(axis=0) for x, _, w in blocks)
        )
        estimates = covariance @ sum(
            np.einsum("gip,gi->p", x, y @ w) for x, y, w in blocks
        )
        weighted_rss = sum(
            np.sum((y - x @ estimates) @ w * (y - x @ estimates)) for x, y, w in blocks
        )
        log_det = -sum(len(y) * np.linalg.slogdet(w)[1] for _, y, w in blocks)
        log_det -= self._restricted * np.linalg.slogdet(covariance)[1]
        return (
            log_det + weighted_rss + self._df() * math.log(2 * math.pi),
            estimates,
            covariance,
            weighted_rss,
        )

    def _df(self):
        return len(self.y) - self._restricted * len(self.terms)

    def _scale(self, variance_ratio):
        return self._evaluate([1, variance_ratio])[3] / self._df()

    def _search(self):
        def criterion(variance_ratio):
            return self._evaluate(
                self._scale(variance_ratio) * np.array([1, variance_ratio])
            )[0]

        best = min(
            np.arange(-12.0, 20.0), key=lambda log_ratio: criterion(math.exp(log_ratio))
        )
        for step in 0.5 ** np.arange(1, 22):
            best = min(
                [best, best - step, best + step],
                key=lambda log_ratio: criterion(math.exp(log_ratio)),
            )
        return math.exp(best) if criterion(math.exp(best)) < criterion(0) else 0.0

    def coefficients(self):
        fit_stats = (
            len(self.y),
            self.n_participants,
            self.participant_var,
            self.residual_var,
            self.criterion,
        )
        return [
            (*term, *fit_stats)
            for term in zip(self.terms, self.estimates, self.errors, strict=True)
        ]

    def coefficient_tests(self):
        """Return coefficient t-tests, estimating Satterthwaite degrees of freedom by finite differences."""
        df = np.full(len(self.terms), float(self._df()))
        if self.participant_var:
            steps = np.diag(
                [
                    1e-4 * self.residual_var,
                    3e-4 * self.participant_var + 1e-5 * self.residual_var,
                ]
            )

            def evaluate_at(offset):
                return self._evaluate(self._variances + offset)

            hessian = [
                [
                    evaluate_at(a + b)[0]
                    - evaluate_at(a - b)[0]
                    - evaluate_at(b - a)[0]
                    + evaluate_at(-a - b)[0]
                    for a in steps
                ]
                for b in steps
            ]
            gradients = np.array(
                [
                    np.diag(evaluate_at(step)[2] - evaluate_at(-step)[2]) / 2
                    for step in steps
                ]
            )
            df = (
                2
                * self.errors**4
                / np.diag(
                    gradients.T @ np.linalg.inv(np.array(hessian) / 8) @ gradients
                )
            )
        term_stats = zip(
            self.terms,
            self.estimates,
            self.errors,
            self.estimates / self.errors,
            df,
            strict=True,
        )
        return [(*row, t_tail(*row[-2:])) for row in term_stats]

    def estimate_correlations(self):
        correlations = self.covariance / np.outer(self.errors, self.errors)
        indexed_terms = list(enumerate(self.terms))
        return [
            (a, b, round(correlations[i, j], 4))
            for i, a in indexed_terms
            for j, b in indexed_terms
            if a < b
        ]

    def wald_tests(self):
        effects = np.array(
            [
                ":".join(part.split("=")[0] for part in term.split(":"))
                for term in self.terms
            ]
        )
        table = []
        for effect in set(effects):
            mask = effects == effect
            chisq = (
                self.estimates[mask]
                @ np.linalg.inv(self.covariance[mask][:, mask])
                @ self.estimates[mask]
            )
            table.append(
                (effect, chisq, mask.sum(), chi_square_tail(chisq, mask.sum()))
            )
        return table

    def _uncertainty(self, contrast, max_correction_rows):
        """Return a contrast's Kenward-Roger SE and degrees of freedom, or (unadjusted SE, None) above the row limit."""
        phi = self.covariance
        if len(self.y) > max_correction_rows:
            return math.sqrt(contrast @ phi @ contrast), None
        pairs = list(itertools.product(range(2), repeat=2))
        p = np.zeros((2, *phi.shape))
        q = np.zeros((2, 2, *phi.shape))
        traces = np.zeros((2, 2))
        for x, _, v in self._blocks(self._variances):
            w = np.linalg.inv(v)
            components = [np.eye(len(v)), np.ones_like(v)]
            for i, j in pairs:
                p[i] -= (i == j) * (x.mT @ (w @ components[i] @ w) @ x).sum(axis=0)
                q[i, j] += (x.mT @ (w @ components[i] @ w @ components[j] @ w) @ x).sum(
                    axis=0
                )
                traces[i, j] += len(x) * np.trace(w @ components[i] @ w @ components[j])
        for i, j in pairs:
            traces[i, j] += np.trace(phi @ p[i] @ phi @ p[j] - 2 * phi @ q[i, j])
        weights = 2 * np.linalg.inv(traces)
        adjusted_phi = (
            phi
            + 2
            * phi
            @ sum(weights[i, j] * (q[i, j] - p[i] @ phi @ p[j]) for i, j in pairs)
            @ phi
        )
        u = np.outer(contrast, contrast) / (contrast @ phi @ contrast) @ phi @ p @ phi
        a1 = sum(weights[i, j] * np.trace(u[i]) * np.trace(u[j]) for i, j in pairs)
        a2 = sum(weights[i, j] * np.trace(u[i] @ u[j]) for i, j in pairs)
        b = (a1 + 6 * a2) / 2
        g = (2 * a1 - 5 * a2) / (3 * a2)
        c1, c2, c3 = np.array([g, 1 - g, 3 - g]) / (3 + 2 * (1 - g))
        rho = (1 - a2) ** 2 * (1 + c1 * b) / ((1 - c2 * b) ** 2 * (1 - c3 * b))
        return math.sqrt(contrast @ adjusted_phi @ contrast), 4 + 3 / (rho - 1)

    def _average_row(self, **fixed_levels):
        grid = pd.DataFrame(
            itertools.product(*self.levels.values()), columns=list(self.levels)
        )
        return self.design(grid.assign(**fixed_levels)).mean().to_numpy()

    def marginal_means(self, factor, max_correction_rows=math.inf):
        table = []
        for level in self.levels[factor]:
            design_row = self._average_row(**{factor: level})
            estimate, (se, df) = design_row @ self.estimates, self._uncertainty(
                design_row, max_correction_rows
            )
            margin = se * t_critical(df)
            table.append(
                (factor, level, estimate, se, df, estimate - margin, estimate + margin)
            )
        return table

    def contrasts(self, factor, max_correction_rows=math.inf, **fixed_levels):
        table = []
        for pair in itertools.combinations(self.levels[factor], 2):
            a, b = (
                self._average_row(**{factor: level}, **fixed_levels) for level in pair
            )
            estimate, (se, df) = (a - b) @ self.estimates, self._uncertainty(
                a - b, max_correction_rows
            )
            p = studentized_range_tail(
                math.sqrt(2) * abs(estimate / se), len(self.levels[factor]), df
            )
            table.append(
                (
                    *pair,
                    a @ self.estimates,
                    b @ self.estimates,
                    estimate,
                    se,
                    df,
                    estimate / se,
                    p,
                )
            )
        return table

    def random_intercepts(self) -> pd.DataFrame:
        residuals = pd.Series(self.y - self.x @ self.estimates).groupby(
            self.rows["participant_id"]
        )
        table = pd.DataFrame(
            {"n_rows": residuals.size(), "mean_residual": residuals.mean()}
        )
        scaled_participant_var = table["n_rows"] * self.participant_var
        table["shrinkage"] = scaled_participant_var / (
            scaled_participant_var + self.residual_var
        )
        return table.assign(intercept=table["shrinkage"] * table["mean_residual"])

    def scaled_residuals(self) -> np.ndarray:
        intercepts = (
            self.rows["participant_id"]
            .map(self.random_intercepts()["intercept"])
            .to_numpy()
        )
        return (self.y - self.x @ self.estimates - intercepts) / math.sqrt(
            self.residual_var
        )

    def residual_quartiles(self):
        return [
            (
                len(self.y),
                *np.quantile(self.scaled_residuals(), [0, 0.25, 0.5, 0.75, 1]),
            )
        ]


def interaction_test(
    rows: pd.DataFrame, response: str, factors: list[str]
) -> list[tuple]:
    """Run a likelihood-ratio test for the interaction between the first two factors."""
    reduced_model, full_model = (
        MixedModel(rows, response, factors, interaction, restricted=False)
        for interaction in (False, True)
    )

    def summarize_fit(model: MixedModel) -> tuple:
        npar = len(model.terms) + 2
        deviance = model.criterion
        return (
            npar,
            -deviance / 2,
            deviance,
            deviance + 2 * npar,
            deviance + npar * math.log(len(model.y)),
        )

    chisq = reduced_model.criterion - full_model.criterion
    df = len(full_model.terms) - len(reduced_model.terms)
    return [
        ("additive", *summarize_fit(reduced_model), None, None, None),
        (
            "interaction",
            *summarize_fit(full_model),
            chisq,
            df,
            chi_square_tail(chisq, df),
        ),
    ]
