"""Food delivery: order lines, runner trips, toppings, revenue and runner performance."""
