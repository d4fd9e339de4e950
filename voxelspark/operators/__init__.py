"""DataFrame operators: predictions, sampling, augmentation, volumes and models."""
