"""Record linkage between clinic patients and external laboratory results, which have no clinic IDs."""
