SELECT DISTINCT season FROM races
