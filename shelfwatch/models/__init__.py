"""Jobs that fit or apply a model: object detection, image categories, views, topics, forecasts."""
