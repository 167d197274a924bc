"""Access to the cluster's shared file system."""
