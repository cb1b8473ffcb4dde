-- The default keywords.
['ayungin', 'diaoyu', 'east china sea', 'huangyan', 'luconia', 'natuna', 'nine-dash', 'paracel',
 'pratas', 'reed bank', 'sabina shoal', 'scarborough', 'second thomas', 'senkaku',
 'south china sea', 'spratly', 'taiwan strait', 'vanguard bank', 'west philippine', 'whitsun']
