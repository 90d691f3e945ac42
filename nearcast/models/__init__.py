"""Models for forecasting, segmentation, recommendations, response prediction and theme discovery."""
