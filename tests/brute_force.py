"""In-memory NumPy reference implementations used to validate the distributed statistics."""

import numpy as np


def standardize(rows, by=None):
    by = rows if by is None else by
    has_variance = np.ptp(by, axis=0) > 0
    return np.where(
        has_variance,
        (rows - by.mean(axis=0)) / np.where(has_variance, by.std(axis=0), 1),
        0,
    )


def pairwise_distances(rows, points):
    return np.array([np.linalg.norm(rows - point, axis=1) for point in points]).T


def label_means(rows, labels):
    return np.array([rows[labels == label].mean(axis=0) for label in np.unique(labels)])


def lloyd_kmeans(rows, centroids):
    centroids, labels = centroids.copy(), None
    while not np.array_equal(
        labels, labels := pairwise_distances(rows, centroids).argmin(axis=1)
    ):
        centroids[np.unique(labels)] = label_means(rows, labels)
    return centroids, labels


def calinski_harabasz(rows, labels):
    """Return the within-cluster sum of squares and the Calinski-Harabasz score."""
    k = len(np.unique(labels))
    within_ss = sum(
        rows[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )
    between_ss = rows.var(axis=0).sum() * len(rows) - within_ss
    return within_ss, (between_ss / (k - 1)) / (within_ss / (len(rows) - k))


def silhouette_score(rows, labels):
    scores = []
    for row, label in zip(rows, labels):
        distances, same_cluster = np.linalg.norm(rows - row, axis=1), labels == label
        intra_dist = distances[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        inter_dist = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if same_cluster.sum() > 1
            else 0
        )
    return np.mean(scores)


def log_density(rows, mean, covariance):
    centred = rows - mean
    mahalanobis_sq = (centred * np.linalg.solve(covariance, centred.T).T).sum(axis=1)
    return -0.5 * (np.linalg.slogdet(2 * np.pi * covariance)[1] + mahalanobis_sq)


def log_joint(rows, weights, means, covariances):
    return np.array(
        [
            np.log(w) + log_density(rows, m, c)
            for w, m, c in zip(weights, means, covariances)
        ]
    ).T


def log_likelihood(rows, *mixture_params):
    return np.logaddexp.reduce(log_joint(rows, *mixture_params), axis=1).sum()


def estimate_mixture_params(rows, responsibilities, covariance_type):
    """Estimate weights, means and covariances from soft or hard responsibilities, one column per component."""
    weights = responsibilities.mean(axis=0)
    identity = np.eye(rows.shape[1])
    means = [np.average(rows, axis=0, weights=resp) for resp in responsibilities.T]
    full_covs = [np.cov(rows.T, aweights=resp, ddof=0) for resp in responsibilities.T]
    covs_by_type = {
        "full": full_covs,
        "tied": [np.average(full_covs, axis=0, weights=weights)] * len(full_covs),
        "diag": [cov * identity for cov in full_covs],
        "spherical": [np.diag(cov).mean() * identity for cov in full_covs],
    }
    return (
        weights,
        means,
        [cov + 1e-6 * identity for cov in covs_by_type[covariance_type]],
    )


def one_hot(labels):
    return np.equal.outer(labels, np.unique(labels)).astype(float)


def factor_analysis(rows, n_factors, max_iterations=1000):
    """Estimate factor loadings and noise variances by iterative SVD."""
    centred = np.linalg.qr(rows - rows.mean(axis=0), mode="r") / np.sqrt(len(rows))
    noise_var = np.ones(rows.shape[1])
    prev_loglik = -np.inf
    for _ in range(max_iterations):
        _, singular_values, vt = np.linalg.svd(
            centred / np.sqrt(noise_var), full_matrices=False
        )
        top_eigvals = singular_values[:n_factors] ** 2
        tail_eigvals = singular_values[n_factors:] ** 2
        loadings = (
            np.sqrt(np.outer(np.maximum(top_eigvals - 1, 0), noise_var))
            * vt[:n_factors]
        )
        loglik = (
            -len(rows)
            / 2
            * (np.log(top_eigvals).sum() + tail_eigvals.sum() + np.log(noise_var).sum())
        )
        if loglik - prev_loglik < 0.01:
            break
        # The standard subtraction loses precision near the variance floor, so use it only to cross-check this sum.
        residual_var = noise_var * (
            np.r_[np.minimum(top_eigvals, 1), tail_eigvals] @ vt**2
        )
        assert (
            np.abs(
                (centred**2).sum(axis=0) - (loadings**2).sum(axis=0) - residual_var
            ).max()
            < 1e-9
        )
        noise_var = np.maximum(residual_var, 1e-12)
        prev_loglik = loglik
    signs = [np.sign(factor[np.abs(factor).argmax()]) for factor in loadings]
    return loadings * np.reshape(signs, (-1, 1)), noise_var


def nearest_centroid_accuracy(rows, labels, is_training):
    """Return the test accuracy of a nearest-centroid classifier fitted on the standardized training rows."""
    scaled = standardize(rows, by=rows[is_training])
    centroids = label_means(scaled[is_training], labels[is_training])
    predicted = np.unique(labels[is_training])[
        pairwise_distances(scaled[~is_training], centroids).argmin(axis=1)
    ]
    return np.mean(predicted == labels[~is_training])
