"""NumPy reference models and feature selection criteria for small dense arrays. They share no code with the library."""

from collections import Counter

import numpy as np


def entropy(*columns) -> float:
    probs = np.array(list(Counter(zip(*columns)).values())) / len(columns[0])
    return float(-(probs * np.log2(probs)).sum())


def select_features_greedily(
    features, labels, method, k, beta=1.0
) -> list[tuple[int, float]]:
    """Run forward feature selection, computing each criterion directly from its definition."""

    def mutual_info(x, z):
        return entropy(x) + entropy(z) - entropy(x, z)

    def interaction_info(x, z):
        return mutual_info(x, z) - (
            entropy(x, labels)
            + entropy(z, labels)
            - entropy(x, z, labels)
            - entropy(labels)
        )

    penalties = {
        "mim": lambda x, selected: 0.0,
        "mifs": lambda x, selected: beta * sum(mutual_info(x, z) for z in selected),
        "mrmr": lambda x, selected: np.mean([mutual_info(x, z) for z in selected]),
        "jmi": lambda x, selected: np.mean([interaction_info(x, z) for z in selected]),
        "icap": lambda x, selected: sum(
            max(interaction_info(x, z), 0) for z in selected
        ),
        "if": lambda x, selected: max(interaction_info(x, z) for z in selected),
    }
    candidates = {
        feature: column.tolist()
        for feature, column in enumerate(features.T)
        if column.any()
    }
    ranking, selected = [], []
    while candidates and len(ranking) < k:
        scores = {
            feature: round(
                mutual_info(x, labels)
                - (penalties[method](x, selected) if selected else 0),
                9,
            )
            for feature, x in candidates.items()
        }
        best = max(scores, key=scores.get)
        ranking.append((best, scores[best]))
        selected.append(candidates.pop(best))
    return ranking


def _standardise(features, weights, *, sample):
    """Return the standardised features, their means and their standard deviations. Constant features become 0."""
    means = np.average(features, axis=0, weights=weights)
    divisor = weights.sum() - ((weights**2).sum() / weights.sum() if sample else 0)
    stds = np.sqrt(weights @ (features - means) ** 2 / divisor)
    stds[np.ptp(features, axis=0) == 0] = np.inf
    return (features - means) / stds, means, stds


def softmax(scores):
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def logistic(features, labels, *, multinomial, weights=None, penalty=0.1):
    """Fit logistic regression by Newton's method. Return a function predicting probabilities in ascending label order."""
    weights = np.ones(len(labels)) if weights is None else weights
    scaled, means, stds = _standardise(features, weights, sample=True)
    design = np.column_stack([np.ones(len(labels)), scaled])
    targets = (labels[:, None] == np.unique(labels)).astype(float)
    norm_weights = weights / weights.sum()
    n_classes = targets.shape[1]
    n_terms = design.shape[1]
    # The binomial fit has two opposite coefficient rows, so doubling the penalty equals penalising their difference.
    penalties = np.tile(
        np.append(0.0, np.full(n_terms - 1, penalty * (1 if multinomial else 2))),
        n_classes,
    )
    params = np.zeros(n_classes * n_terms)
    for _ in range(25):
        probs = softmax(design @ params.reshape(n_classes, n_terms).T)
        gradient = (
            ((probs - targets) * norm_weights[:, None]).T @ design
        ).ravel() + penalties * params
        covariances = (
            probs[:, :, None]
            * (np.eye(n_classes) - probs[:, None, :])
            * norm_weights[:, None, None]
        )
        hessian = np.einsum(
            "lab,li,lj->aibj", covariances, design, design, optimize=True
        ).reshape(len(params), -1)
        params -= np.linalg.lstsq(hessian + np.diag(penalties), gradient, rcond=1e-12)[
            0
        ]
    class_params = params.reshape(n_classes, n_terms)
    return lambda x: softmax(
        class_params[:, 0] + (x - means) / stds @ class_params[:, 1:].T
    )


def fit_linear(features, labels, *, weights=None, l2=0.1, l1=0.0) -> np.ndarray:
    """Fit penalised least squares by coordinate descent on the normal equations. Return the intercept and coefficients."""
    weights = np.ones(len(labels)) if weights is None else weights
    scaled, means, stds = _standardise(features, weights, sample=False)
    norm_weights = weights / weights.sum()
    centred = labels - norm_weights @ labels
    gram = scaled.T * norm_weights @ scaled + l2 / np.sqrt(
        norm_weights @ centred**2
    ) * np.eye(len(means))
    rhs = scaled.T * norm_weights @ centred
    params = np.linalg.solve(gram, rhs)
    for _ in range(3_000 if l1 else 0):
        for j in range(len(params)):
            rho = rhs[j] - gram[j] @ params + gram[j, j] * params[j]
            params[j] = np.sign(rho) * max(abs(rho) - l1, 0) / gram[j, j]
    coefficients = params / stds
    return np.append(norm_weights @ labels - coefficients @ means, coefficients)


def naive_bayes(features, labels):
    """Fit multinomial naive Bayes (smoothing 1). Return a function predicting probabilities in ascending label order."""
    targets = (labels[:, None] == np.unique(labels)).astype(float)
    priors = targets.sum(axis=0) + 1
    totals = targets.T @ features + 1
    return lambda x: softmax(
        np.log(priors) + x @ np.log(totals / totals.sum(axis=1, keepdims=True)).T
    )


def fit_greedy_tree(features, targets, depth, *, by_entropy=False, min_leaf=1):
    """Fit a decision tree by exhaustive split search. Return a function predicting the mean ``targets`` of a row's leaf.

    ``targets`` is one-hot classes or a single regression column: Gini impurity is the variance of the class indicators.
    """

    def purity(sums, sizes):
        if by_entropy:
            return (sums * np.log(np.maximum(sums, 1e-300) / sizes)).sum(axis=-1)
        return (sums**2 / sizes).sum(axis=-1)

    best_split = None
    best_purity = purity(targets.sum(axis=0), len(targets)) + 1e-9
    sizes = np.arange(1, len(targets))[:, None]
    for feature in range(features.shape[1] if depth and len(targets) > 1 else 0):
        order = np.argsort(features[:, feature])
        values, left = features[order, feature], targets[order].cumsum(axis=0)[:-1]
        purities = purity(left, sizes) + purity(targets.sum(axis=0) - left, sizes[::-1])
        purities[
            (values[:-1] == values[1:])
            | (np.minimum(sizes, sizes[::-1])[:, 0] < min_leaf)
        ] = -np.inf
        if purities.max() > best_purity:
            best_split = (feature, values[purities.argmax() :][:2].mean())
            best_purity = purities.max()
    if best_split is None:
        return lambda x: np.tile(targets.mean(axis=0), (len(x), 1))

    feature, threshold = best_split
    left_mask = features[:, feature] <= threshold
    left, right = (
        fit_greedy_tree(
            features[mask],
            targets[mask],
            depth - 1,
            by_entropy=by_entropy,
            min_leaf=min_leaf,
        )
        for mask in (left_mask, ~left_mask)
    )
    return lambda x: np.where((x[:, feature] <= threshold)[:, None], left(x), right(x))


def lasso_kkt_violation(features, labels, penalty, intercept, coefficients) -> float:
    """Return the largest KKT violation of an L1 logistic regression fit, as a fraction of the penalty."""
    residuals = 1 / (1 + np.exp(-intercept - features @ coefficients)) - labels
    is_varying = np.ptp(features, axis=0) > 0
    assert not coefficients[~is_varying].any()
    varying = features[:, is_varying]
    gradient = (
        residuals
        @ (varying - varying.mean(axis=0))
        / len(labels)
        / varying.std(axis=0, ddof=1)
    )
    signs = np.sign(coefficients[is_varying])
    violations = np.where(
        signs == 0, np.abs(gradient) - penalty, np.abs(gradient + penalty * signs)
    )
    return max(violations.max(initial=0), abs(residuals.mean())) / penalty
