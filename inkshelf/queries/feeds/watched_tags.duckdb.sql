-- The tags that the manga feed watches by default.
['Horror', 'Girls'' Love', 'Boys'' Love']
