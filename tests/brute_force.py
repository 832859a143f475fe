"""Brute-force reference implementations of the clustering algorithms and metrics, using a full distance matrix."""

import numpy as np


def pairwise_distances(left, right):
    return np.sqrt(
        sum(
            (left[:, None, axis] - right[None, :, axis]) ** 2
            for axis in range(left.shape[1])
        )
    )


def lloyd_kmeans(points, centroids):
    """Run Lloyd's algorithm and return the final centroids and labels."""
    for _ in range(300):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                points[labels == j].mean(axis=0) if (labels == j).any() else centroid
                for j, centroid in enumerate(centroids)
            ]
        )
        shift, centroids = ((new_centroids - centroids) ** 2).sum(), new_centroids
        if shift <= 1e-4:
            break
    return centroids, pairwise_distances(points, centroids).argmin(axis=1)


def initial_centroids(points, spend, k):
    order = np.argsort(spend, kind="stable")
    return points[[order[(2 * j + 1) * len(points) // (2 * k)] for j in range(k)]]


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in np.unique(labels)
    )


def dbscan(points, eps, min_samples):
    """Return cluster labels and neighbour counts. Clusters are expanded one at a time, in row order."""
    is_neighbour = pairwise_distances(points, points) <= eps
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] == -1:
            labels[seed] = cluster = labels.max() + 1
            frontier = [seed]
            while frontier:
                new_members = np.flatnonzero(
                    is_neighbour[frontier.pop()] & (labels == -1)
                )
                labels[new_members] = cluster
                frontier.extend(new_members[is_core[new_members]])
    return labels, is_neighbour.sum(axis=1)


def silhouettes(points, labels):
    unique_labels, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    distance_sums = pairwise_distances(points, points) @ (
        cluster_indices[:, None] == np.arange(len(unique_labels))
    )
    scores = []
    for row, cluster in zip(distance_sums, cluster_indices):
        intra_dist = row[cluster] / max(1, sizes[cluster] - 1)
        inter_dist = np.delete(row / sizes, cluster).min()
        scores.append(
            0.0
            if sizes[cluster] == 1 or intra_dist == inter_dist
            else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
        )
    return np.array(scores)


def calinski_harabasz(points, labels):
    within_ss = inertia(points, labels)
    k = len(np.unique(labels))
    between_ss = ((points - points.mean(axis=0)) ** 2).sum() - within_ss
    return between_ss / (k - 1) / (within_ss / (len(points) - k))


def davies_bouldin(points, labels):
    centroids = compute_centroids(points, labels)
    scatter = np.array(
        [
            pairwise_distances(points[labels == label], centroid[None]).mean()
            for label, centroid in zip(np.unique(labels), centroids)
        ]
    )
    centroid_distances = pairwise_distances(centroids, centroids)
    centroid_distances[centroid_distances == 0] = np.inf
    return ((scatter[:, None] + scatter) / centroid_distances).max(axis=1).mean()


def adjusted_rand(left, right):
    pairs = np.triu_indices(len(left), 1)
    same_left, same_right = (
        (labels[:, None] == labels)[pairs] for labels in (left, right)
    )
    expected = same_left.sum() * same_right.mean()
    return ((same_left & same_right).sum() - expected) / (
        (same_left.sum() + same_right.sum()) / 2 - expected
    )
