"""Features, classifiers, validation and the saved models that the detectors load."""
