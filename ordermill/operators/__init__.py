"""DataFrame -> DataFrame transforms of the order warehouse.

Each operator declares its plan with built-in expressions; none collects rows
to the driver.  Grouped operators pre-aggregate before any window or join, so a
hot city or buyer is reduced map-side before it reaches a single task.
"""
