"""Model training and calibration."""
