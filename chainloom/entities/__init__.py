"""Address attribution: provider tags, tag history, and label propagation over transfers."""
